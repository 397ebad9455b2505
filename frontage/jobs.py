"""Registry of batch jobs by topic. Each takes a SparkSession and a directory of raw tables, and returns a DataFrame."""

from frontage.features import competitors, properties
from frontage.models import evaluation, oversampling, reports, training, tuning
from frontage.plans import loads, publication, site_selection
from frontage.reports import charts, documents, estimates, markets, profiles
from frontage.reviews import learned, lexicon
from frontage.scoring import market, prediction, recommendations
from frontage.sources import listing_drops
from frontage.spatial import grouping, proximity
from frontage.warehouse import integration, publishing, quality, tracts, updates

TOPICS = {
    "Warehouse": (
        loads.load_categories,
        loads.load_business_types,
        loads.load_demographics,
        loads.load_traffic,
        loads.load_properties,
        loads.load_competitors,
        loads.build_warehouse,
        loads.load_with_control_totals,
        integration.integrate_competitor_sources,
        listing_drops.ingest_listing_csv,
        publishing.load_properties_to_database,
        publication.publish_warehouse_to_database,
        tracts.load_tract_areas,
        updates.backfill_properties,
        updates.backfill_tract_keys,
        updates.backfill_deliveries,
        updates.backfill_competition_fact,
    ),
    "Data quality": (
        quality.validate_competitors,
        quality.star_integrity_report,
        tracts.normalize_tract_codes,
        tracts.tract_key_preview,
        profiles.null_profile,
        profiles.feature_drift_report,
    ),
    "Features": (
        competitors.label_competitors,
        competitors.competitor_training_table,
        competitors.scale_competitor_features,
        competitors.split_train_test,
        properties.property_market_profile,
        properties.property_model_features,
    ),
    "Models": (
        training.competitor_success_model,
        training.held_out_leakage_report,
        training.boosted_after_oversampling,
        training.forest_all_features,
        training.forest_site_features,
        training.model_comparison,
        reports.trained_model_reports,
        training.feature_importance_ranking,
        tuning.forest_grid_search,
        oversampling.oversample_minority_labels,
        evaluation.classification_report,
    ),
    "Scores": (
        site_selection.site_selection_end_to_end,
        site_selection.property_success_fact,
        site_selection.fact_score_means_by_label,
        prediction.predict_property_success,
        market.baseline_property_labels,
        market.market_saturation,
        market.foot_traffic_scores,
        market.suitability_scores,
        market.category_fit_scores,
        market.fallback_scores_clipped,
        market.fallback_scores_density,
        market.score_means_by_label,
    ),
    "Recommendations": (
        market.top_sites_per_city,
        recommendations.recommend_categories,
        recommendations.recommend_business_types,
        recommendations.site_recommendation_summaries,
        markets.tract_category_demand,
    ),
    "Maps": (
        market.suitability_heatmap,
        proximity.nearest_station,
        proximity.nearest_traffic_point,
        proximity.measure_property_traffic,
        proximity.nearest_rivals,
        proximity.surroundings_within_radius,
        grouping.merge_duplicate_places,
        grouping.business_districts,
        documents.export_site_documents,
    ),
    "Reviews": (
        lexicon.review_sentiment,
        lexicon.place_review_summary,
        learned.review_sentiment_model,
    ),
    "Reports": (
        profiles.success_label_counts,
        profiles.competition_presence_counts,
        profiles.summary_stats,
        profiles.stats_by_success_label,
        profiles.competitor_correlations,
        charts.competitor_histograms,
        charts.review_count_histogram,
        charts.saturation_histograms,
        charts.suitability_by_density,
        charts.density_curves,
        markets.success_by_income_and_traffic,
        markets.market_dashboard,
        estimates.approx_demographic_medians,
        estimates.approx_price_quartiles,
        estimates.approx_distinct_places,
    ),
}

JOBS = {job.__name__: job for jobs in TOPICS.values() for job in jobs}
