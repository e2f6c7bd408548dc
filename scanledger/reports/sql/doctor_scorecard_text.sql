-- uses: doctor_scorecard
SELECT recipient_id, fio, '22.06.2026' AS report_date, coalesce(texts[1], '—') AS units_text,
    coalesce(texts[2], '—') AS norm_text, coalesce(texts[3], '—') AS projected_text,
    coalesce(texts[4] || '%', '—') AS projected_pct, coalesce(texts[5] || '%', '—') AS achieved_pct
FROM (
    SELECT *, [
        CASE WHEN isfinite(x) THEN
            translate(format('{:,.2f}', round_even(round(1e6 * x) / 1e4, 0) / 100 + 0), ',.', ' ,')
        END
        FOR x IN [units::DOUBLE, norm, projected, projected_share * 100, achieved_share * 100]
    ] AS texts
    FROM doctor_scorecard
)
