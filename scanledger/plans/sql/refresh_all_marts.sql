-- uses: workload_summary, centre_daily_counts, primary_conclusions, oncology_referrals
-- uses: benefit_cohort, inpatient_fact, clean_mirror, backlog_snapshot, overdue_studies
-- uses: ai_usage, ai_model_usage, dismissals_register
SELECT 'workload_summary' AS mart, true AS succeeded, count(*) AS row_count FROM workload_summary
UNION ALL SELECT 'centre_daily_counts', true, count(*) FROM centre_daily_counts
UNION ALL SELECT 'primary_conclusions', true, count(*) FROM primary_conclusions
UNION ALL SELECT 'oncology_referrals', true, count(*) FROM oncology_referrals
UNION ALL SELECT 'benefit_cohort', true, count(*) FROM benefit_cohort
UNION ALL SELECT 'inpatient_fact', true, count(*) FROM inpatient_fact
UNION ALL SELECT 'clean_mirror', true, count(*) FROM clean_mirror
UNION ALL SELECT 'backlog_snapshot', true, count(*) FROM backlog_snapshot
UNION ALL SELECT 'overdue_studies', true, count(*) FROM overdue_studies
UNION ALL SELECT 'ai_usage', true, count(*) FROM ai_usage
UNION ALL SELECT 'ai_model_usage', true, count(*) FROM ai_model_usage
UNION ALL SELECT 'dismissals_register', true, count(*) FROM dismissals_register
