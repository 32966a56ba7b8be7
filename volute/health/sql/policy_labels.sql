-- Every label for each distinct row of `measures`, which the definition that uses this one supplies.
-- uses: policy_rungs
SELECT m.*,
       arg_min(label, step) FILTER (ladder = 'factor') AS risk_factor,
       (arg_min(label, step) FILTER (ladder = 'score'))::INTEGER AS failure_risk_score,
       arg_min(label, step) FILTER (ladder = 'category') AS risk_category,
       arg_min(label, step) FILTER (ladder = 'action') AS recommended_action
FROM measures m
JOIN policy_rungs
  ON (avg_vibration > vibration_above IS TRUE)::INTEGER + (avg_flow_rate < flow_below IS TRUE)::INTEGER
   + (service_age_days > age_above IS TRUE)::INTEGER + (total_incidents >= incidents_from IS TRUE)::INTEGER >= needed
GROUP BY ALL
