SELECT patient_id, benefit_short_name AS benefit, start_date AS benefit_start,
    coalesce(end_date, DATE '2099-12-31') AS benefit_end
FROM benefits
WHERE benefit_code IN ('940', '941') AND patient_status_id = '11' AND status_llo_id = '4'
