WITH RECURSIVE people AS (
    SELECT DISTINCT inmate_number, bdate, nullif(lower(rtrim(last_nm, ' ')), '') AS l,
           nullif(lower(rtrim(first_nm, ' ')), '') AS f, nullif(lower(rtrim(mid_nm, ' ')), '') AS m
    FROM roster WHERE inmate_number IS NOT NULL
), links AS (
    SELECT DISTINCT a.inmate_number AS one, b.inmate_number AS another
    FROM people a JOIN people b USING (bdate)
    WHERE (a.l = b.l AND a.f = b.f) OR (a.l = b.l AND a.m = b.m) OR (a.f = b.f AND a.m = b.m)
), reached AS (
    SELECT inmate_number, inmate_number AS member FROM people
    UNION
    SELECT inmate_number, another FROM reached JOIN links ON member = one
)
SELECT inmate_number, min(member) AS person_id, count(*) AS group_size
FROM reached
GROUP BY inmate_number
