-- Every profile row with its recent searches and the list of the rules that it fails.
SELECT *, list_filter([
    if(last_login < TIMESTAMPTZ '2026-03-30 05:00:00', NULL, 'inactive'),
    if(subscription_status = 'churned', NULL, 'churned'),
    if(search_count >= 3, NULL, 'searches'),
    if(length(phone) > 0, NULL, 'phone'),
    if(sms_consent, NULL, 'consent'),
    if(opt_outs > 0, 'not_suppressed', NULL),
    if(dnd_until >= TIMESTAMPTZ '2026-04-29 05:00:00', 'no_dnd', NULL)
], lambda name: name IS NOT NULL) AS failed
FROM (
    SELECT *,
        (SELECT count(*) FROM {{recent_searches}} e WHERE e.renter_id = r.renter_id) AS search_count,
        (SELECT count(*) FROM suppression_list o WHERE o.renter_id = r.renter_id) AS opt_outs
    FROM renter_profiles r
)
