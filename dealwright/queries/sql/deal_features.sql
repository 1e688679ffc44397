-- uses: deal_daily_snapshots, rep_track_record
SELECT snapshot_date, deal_id, deal_type, source, product_tier, industry, size_band, region, stage, stage_order,
    if(amount_usd > 0, ln(1 + abs(amount_usd)), 0) AS amount_log,
    (amount_usd IS NULL)::INTEGER AS amount_missing,
    ln(1 + least(days_since_created, 400)) AS age_log,
    ln(1 + greatest(least(coalesce(days_in_stage, days_since_created), 300), 0)) AS days_in_stage_log,
    greatest(least(days_to_expected_close, 240), -120)::INTEGER AS days_to_close,
    is_close_date_past::INTEGER AS is_close_date_past,
    least(close_date_pushes, 10)::INTEGER AS close_date_pushes,
    activities_7d, activities_30d, buyer_responses_30d,
    ln(1 + buyer_responses_total) AS responses_total_log,
    meetings_total,
    least(coalesce(days_since_last_activity, days_since_created), 120)::INTEGER AS days_since_activity,
    least(coalesce(days_since_buyer_response, days_since_created), 120)::INTEGER AS days_since_response,
    rep_win_rate,
    ln(1 + rep_closed_deals) AS rep_closed_log
FROM deal_daily_snapshots JOIN rep_track_record USING (snapshot_date, deal_id)
