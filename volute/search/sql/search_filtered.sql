-- uses: word_ranking
SELECT * FROM word_ranking WHERE position <= 10
