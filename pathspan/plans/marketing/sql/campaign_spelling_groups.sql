WITH RECURSIVE campaigns AS (
    SELECT campaign, count(*) AS uses,
           lower(regexp_replace(campaign, '[^A-Za-z0-9]', '', 'g')) AS form
    FROM (SELECT unnest(campaign_path) AS campaign FROM conversion_paths)
    WHERE campaign IS NOT NULL GROUP BY campaign
), links AS (
    SELECT a.campaign AS one, b.campaign AS another
    FROM campaigns a JOIN campaigns b ON abs(length(a.form) - length(b.form)) <= 1
    WHERE CASE WHEN least(length(a.form), length(b.form)) >= 8 THEN levenshtein(a.form, b.form) <= 1
               ELSE a.form = b.form AND a.form <> '' END
), reached AS (
    SELECT campaign, uses, campaign AS member FROM campaigns
    UNION
    SELECT campaign, uses, another FROM reached JOIN links ON member = one
)
SELECT r.campaign, r.uses, first(member ORDER BY m.uses DESC, member) AS usual_spelling,
       count(*) AS group_size
FROM reached r JOIN campaigns m ON member = m.campaign
GROUP BY r.campaign, r.uses
