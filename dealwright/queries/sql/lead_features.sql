-- uses: lead_daily_snapshots
SELECT snapshot_date, lead_id, source, industry, size_band, region, seniority,
    is_existing_customer::INTEGER AS is_existing_customer,
    job_title_missing::INTEGER AS job_title_missing,
    ln(1 + least(days_since_created, 180)) AS age_log,
    ln(1 + touches_total) AS touches_log,
    least(coalesce(days_since_last_touch, days_since_created), 90)::INTEGER AS days_since_touch,
    ln(1 + buyer_responses_total) AS responses_log,
    ln(1 + buyer_responses_7d) AS responses_7d_log,
    least(coalesce(days_since_buyer_response, 90), 90)::INTEGER AS days_since_response,
    ln(1 + meetings_total) AS meetings_log
FROM lead_daily_snapshots
