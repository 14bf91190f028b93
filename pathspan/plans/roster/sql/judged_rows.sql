-- Each roster row with its normalised codes and its state at the standard clock.
SELECT *, upper(rtrim(court, ' ')) AS code, upper(rtrim(category1, ' ')) AS facility,
       code IN ('DST1', 'DST2', 'MUN01') AS listed,
       facility IN ('MAIN JAIL', 'WORK CENTER') AS located,
       coalesce(lower(rtrim(disposition, ' ')) = 'sentenced', false) AS sentenced,
       coalesce(sentenced AND scheduled_cmp_dt >= TIMESTAMP '2025-03-01 12:00:00', false) AS active,
       coalesce(trim(disposition, ' '), '') = '' AS undecided
FROM roster
