WITH verdicts AS {{profile_verdicts}},
steps AS (
    SELECT step::INT AS step,
           ['inactive', 'churned', 'searches', 'phone', 'consent', 'not_suppressed', 'no_dnd'] AS rules
    FROM range(1, 8) t(step)
)
SELECT step, rules[step] AS rule,
    (SELECT count(*) FROM verdicts WHERE NOT list_has_any(failed, rules[:step - 1])) AS entering,
    (SELECT count(*) FROM verdicts WHERE NOT list_has_any(failed, rules[:step])) AS remaining,
    (SELECT count(*) FROM verdicts WHERE list_contains(failed, rules[step])) AS failing,
    (SELECT count(*) FROM verdicts WHERE failed = [rules[step]]) AS failing_only
FROM steps
