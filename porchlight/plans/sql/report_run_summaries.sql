SELECT * EXCLUDE (calls, rate_limit_hits, unanswered_calls) FROM {{run_totals}}
