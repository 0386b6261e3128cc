SELECT * EXCLUDE (status) FROM {{stored_day_verdicts}}
