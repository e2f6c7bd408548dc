SELECT assignment_conduct_id, nullif(accession_number, '') AS accession_number,
    coalesce(payment_source, '') AS payment_source,
    least(
        greatest(date_trunc('second', conduct_date + INTERVAL 3 HOUR), TIMESTAMP '1971-01-01'),
        TIMESTAMP '2099-12-31 23:59:59'
    ) AS conduct_local,
    coalesce(patient_id::VARCHAR, '') AS patient_id,
    patient_birth_date::VARCHAR AS patient_birth_date, try_cast(patient_age AS INT) AS patient_age,
    is_contrast::INT::VARCHAR AS is_contrast, if(isnan(dose_msv), NULL, dose_msv) AS dose_msv
FROM exams
