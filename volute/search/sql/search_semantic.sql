-- uses: meaning_ranking
SELECT * FROM meaning_ranking WHERE position <= 10
