"""Name-to-job catalog, for running jobs by name (``python -m pathlight``) and for tests."""

from __future__ import annotations

from pathlight.plans import audiences, campaigns, conversions, ingest, interests, journeys, models, privacy, sketches, traffic

JOBS = {
    "page_view_fields": traffic.page_view_fields,
    "view_sessions": traffic.view_sessions,
    "bounce_rate": traffic.bounce_rate,
    "bounce_rate_device_sessions": traffic.bounce_rate_device_sessions,
    "landing_pages": traffic.landing_pages,
    "session_summary": traffic.session_summary,
    "user_daily_activity": traffic.user_daily_activity,
    "cross_device_users": traffic.cross_device_users,
    "session_length_histogram": traffic.session_length_histogram,
    "service_transitions": traffic.service_transitions,
    "device_mix": traffic.device_mix,
    "daily_host_traffic": traffic.daily_host_traffic,
    "hourly_service_profile": traffic.hourly_service_profile,
    "heavy_users": traffic.heavy_users,
    "page_view_dedup": traffic.page_view_dedup,
    "late_page_views": traffic.late_page_views,
    "page_view_quality_report": traffic.page_view_quality_report,
    "campaign_touches": campaigns.campaign_touches,
    "visitor_segments": campaigns.visitor_segments,
    "touch_attribution": campaigns.touch_attribution,
    "touch_view_pairs": campaigns.touch_view_pairs,
    "campaign_user_minutes": campaigns.campaign_user_minutes,
    "campaign_dwell_time": campaigns.campaign_dwell_time,
    "campaign_dwell_time_single_touch": campaigns.campaign_dwell_time_single_touch,
    "campaign_dwell_time_per_session": campaigns.campaign_dwell_time_per_session,
    "campaign_daily_reach": campaigns.campaign_daily_reach,
    "visitor_history_refresh": campaigns.visitor_history_refresh,
    "service_signal": interests.service_signal,
    "valid_ad_clicks": interests.valid_ad_clicks,
    "ad_campaign_catalog": interests.ad_campaign_catalog,
    "campaign_dimension": interests.campaign_dimension,
    "ad_signal": interests.ad_signal,
    "ad_signal_events": interests.ad_signal_events,
    "shop_log_load": interests.shop_log_load,
    "shopping_signal": interests.shopping_signal,
    "interest_features": interests.interest_features,
    "interest_feature_matrix": interests.interest_feature_matrix,
    "taxonomy_first_codes": interests.taxonomy_first_codes,
    "user_top_interests": interests.user_top_interests,
    "category_reach": interests.category_reach,
    "taxonomy_conflicts": interests.taxonomy_conflicts,
    "ad_delivery_report": interests.ad_delivery_report,
    "ad_click_mapping_funnel": interests.ad_click_mapping_funnel,
    "late_ad_events": interests.late_ad_events,
    "interest_scores": audiences.interest_scores,
    "score_feed_export": audiences.score_feed_export,
    "score_feed_union": audiences.score_feed_union,
    "merged_scores": audiences.merged_scores,
    "audience_ranks": audiences.audience_ranks,
    "segment_counts": audiences.segment_counts,
    "audience_segments": audiences.audience_segments,
    "audience_grade_mix": audiences.audience_grade_mix,
    "audience_overlap": audiences.audience_overlap,
    "interest_to_audience": audiences.interest_to_audience,
    "excluded_user_audit": audiences.excluded_user_audit,
    "unknown_feed_codes": audiences.unknown_feed_codes,
    "approx_score_quintiles": audiences.approx_score_quintiles,
    "utm_value_audit": campaigns.utm_value_audit,
    "approx_daily_visitors": sketches.approx_daily_visitors,
    "approx_session_duration_quantiles": sketches.approx_session_duration_quantiles,
    "approx_top_urls": sketches.approx_top_urls,
    "approx_campaign_reach": sketches.approx_campaign_reach,
    "approx_audience_overlap": sketches.approx_audience_overlap,
    "page_view_ingest": ingest.page_view_ingest,
    "ad_event_ingest": ingest.ad_event_ingest,
    "page_flow_rank": models.page_flow_rank,
    "interest_clusters": models.interest_clusters,
    "lookalike_audience": models.lookalike_audience,
    "bounce_propensity": models.bounce_propensity,
    "ad_click_propensity": models.ad_click_propensity,
    "interest_score_model": models.interest_score_model,
    "section_paths": journeys.section_paths,
    "campaign_session_bounce": journeys.campaign_session_bounce,
    "visitor_retention": journeys.visitor_retention,
    "campaign_conversions": journeys.campaign_conversions,
    "site_report": journeys.site_report,
    "interest_matrix_import": interests.interest_matrix_import,
    "unknown_category_names": interests.unknown_category_names,
    "traffic_anomalies": traffic.traffic_anomalies,
    "frequent_section_sequences": journeys.frequent_section_sequences,
    "channel_attribution": conversions.channel_attribution,
    "campaign_path_to_purchase": conversions.campaign_path_to_purchase,
    "session_conversion": conversions.session_conversion,
    "ad_conversions": conversions.ad_conversions,
    "audience_churn": audiences.audience_churn,
    "audience_purchase_rate": audiences.audience_purchase_rate,
    "interest_drift": interests.interest_drift,
    "user_data_erasure": privacy.user_data_erasure,
}
