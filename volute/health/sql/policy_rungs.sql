-- The standard policy as a table. A rung applies once `needed` of its limits are passed.
SELECT * FROM (VALUES
    ('factor', 1, 'CRITICAL_VIBRATION', 5.0, NULL, NULL, NULL, 1),
    ('factor', 2, 'LOW_FLOW', NULL, 40.0, NULL, NULL, 1),
    ('factor', 3, 'HIGH_SERVICE_AGE', NULL, NULL, 1400, NULL, 1),
    ('factor', 4, 'REPEAT_FAILURES', NULL, NULL, NULL, 3, 1),
    ('factor', 5, 'ELEVATED_RISK', 4.0, 42.0, 1200, 2, 1),
    ('score', 1, '95', 5.5, NULL, 1400, NULL, 2),
    ('score', 2, '85', 5.0, NULL, 1200, NULL, 2),
    ('score', 3, '70', 4.5, NULL, 1300, NULL, 1),
    ('score', 4, '55', 4.0, NULL, 1100, NULL, 1),
    ('score', 5, '40', 3.5, NULL, 900, NULL, 1),
    ('score', 6, '75', NULL, NULL, NULL, 3, 1),
    ('score', 7, '60', NULL, NULL, NULL, 2, 1),
    ('score', 8, '25', NULL, NULL, NULL, NULL, 0),
    ('category', 1, 'HIGH', 5.0, NULL, 1400, 3, 1),
    ('category', 2, 'MEDIUM', 4.0, NULL, 1100, 2, 1),
    ('category', 3, 'LOW', NULL, NULL, NULL, NULL, 0),
    ('action', 1, 'Schedule immediate bearing inspection', 5.5, NULL, NULL, NULL, 1),
    ('action', 2, 'Plan bearing replacement within 30 days', 5.0, NULL, NULL, NULL, 1),
    ('action', 3, 'Consider unit replacement or major overhaul', NULL, NULL, 1400, NULL, 1),
    ('action', 4, 'Evaluate for retirement - high failure rate', NULL, NULL, NULL, 3, 1),
    ('action', 5, 'Inspect impeller and seals', NULL, 40.0, NULL, NULL, 1),
    ('action', 6, 'Continue normal monitoring', NULL, NULL, NULL, NULL, 0)
) AS rungs (ladder, step, label, vibration_above, flow_below, age_above, incidents_from, needed)
