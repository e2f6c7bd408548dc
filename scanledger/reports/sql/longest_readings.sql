-- uses: reading_time_corrected
SELECT row_number() OVER (ORDER BY r DESC, accession_number, diagnostic_code)::INT AS place,
    accession_number, diagnostic_code,
    printf('%d:%02d:%02d', r // 3600, r // 60 % 60, r % 60) AS raw_time,
    printf('%d:%02d:%02d', c // 3600, c // 60 % 60, c % 60) AS corrected_time,
    cnt_deferred, status_chain
FROM (SELECT *, raw_seconds AS r, corrected_seconds AS c FROM reading_time_corrected)
QUALIFY place <= 20
