WITH RECURSIVE contacts AS (
    SELECT renter_id, regexp_replace(phone, '[^0-9]', '', 'g') AS contact
    FROM renter_profiles WHERE renter_id IS NOT NULL AND length(contact) >= 7
    UNION
    SELECT renter_id,
           translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
    FROM renter_profiles WHERE renter_id IS NOT NULL AND contains(email, '@')
),
personal AS (SELECT * FROM contacts QUALIFY count(*) OVER (PARTITION BY contact) <= 10),
links AS (SELECT a.renter_id AS one, b.renter_id AS other FROM personal a JOIN personal b USING (contact)),
reachable (renter_id, member) AS (
    SELECT renter_id, renter_id FROM renter_profiles WHERE renter_id IS NOT NULL
    UNION SELECT renter_id, other FROM reachable JOIN links ON one = member
)
SELECT renter_id, min(member) AS group_id, count(*) AS group_size,
       bool_or(listed AND member = renter_id) AS suppressed, bool_or(listed) AS group_suppressed
FROM (SELECT *, EXISTS (FROM suppression_list o WHERE o.renter_id = member) AS listed FROM reachable)
GROUP BY ALL
