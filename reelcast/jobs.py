"""Registry of jobs by name, grouped as in the README."""

from reelcast.plans import (
    audits,
    daily,
    deployment,
    evaluation,
    experiments,
    features,
    ingest,
    monitoring,
    profiling,
    publishing,
    run_log,
    scoring,
    splits,
    training,
)
from reelcast.streaming import deliveries as delivery_streams
from reelcast.streaming import evaluation as evaluation_streams
from reelcast.streaming import ratings as rating_streams
from reelcast.streaming import requests as request_streams
from reelcast.streaming import scoring as scoring_streams

JOBS = {
    job.__name__: job
    for job in (
        ingest.read_rating_files,
        ingest.read_movie_files,
        ingest.read_user_files,
        ingest.list_bad_lines,
        ingest.list_dataset_files,
        ingest.load_dataset,
        ingest.preprocess_deliveries,
        ingest.merge_delivered_ratings,
        ingest.upsert_delivered_users,
        audits.check_declared_totals,
        audits.occupation_dictionary_coverage,
        audits.genre_dictionary_coverage,
        audits.fold_file_inventory,
        audits.audit_test_overlap,
        audits.audit_fold_cover,
        audits.derive_base_sets,
        publishing.publish_dataset,
        publishing.publish_model_artifacts,
        profiling.class_balance,
        profiling.stage_row_counts,
        profiling.dataset_profile,
        profiling.approx_dataset_profile,
        profiling.approx_year_median,
        profiling.filter_active_users,
        profiling.renumber_ids,
        features.build_feature_table,
        features.feature_matrix,
        features.movie_genre_strings,
        features.movie_release_years,
        features.merge_ratings,
        features.unmatched_ratings,
        features.category_dictionary,
        features.feature_signature,
        features.scale_release_year,
        features.feature_engagement_rates,
        splits.stratified_split,
        splits.stable_holdout_split,
        splits.positional_kfold,
        splits.sort_ratings,
        splits.leave_n_out_split,
        splits.make_split_files,
        splits.split_coverage,
        splits.fold_preprocessing_state,
        training.train_logistic_regression,
        training.train_random_forest,
        training.train_both_models,
        training.run_named_experiments,
        daily.daily_training_run,
        deployment.promote_new_model,
        deployment.train_publish_and_serve,
        experiments.cross_validate_logistic,
        experiments.cross_validate_forest,
        experiments.evaluate_on_user_holdout,
        experiments.tune_logistic_penalty,
        experiments.logistic_weights,
        experiments.export_forest_trees,
        experiments.train_per_delivery,
        evaluation.confusion_counts,
        evaluation.weighted_metrics,
        evaluation.fold_average_metrics,
        evaluation.segment_metrics,
        evaluation.threshold_sweep,
        scoring.validate_requests,
        scoring.score_requests,
        scoring.encode_requests,
        scoring.unseen_request_values,
        scoring.compare_models_on_requests,
        scoring.evaluate_stored_models,
        scoring.served_prediction_accuracy,
        scoring.top_movies_per_user,
        monitoring.live_model_info,
        monitoring.live_model_now,
        monitoring.request_feature_drift,
        monitoring.training_serving_skew,
        run_log.read_run_metrics,
        run_log.read_run_params,
        run_log.build_run_table,
        run_log.best_model_per_day,
        run_log.append_run_metrics,
        run_log.register_model_versions,
        run_log.latest_model_info,
        run_log.signature_changes,
        delivery_streams.stream_load_deliveries,
        rating_streams.stream_feature_rows,
        rating_streams.stream_daily_class_balance,
        rating_streams.stream_user_holdout,
        evaluation_streams.stream_weighted_metrics,
        scoring_streams.score_requests_stream,
        scoring_streams.score_stream_with_reload,
        request_streams.stream_request_counts,
        request_streams.stream_request_outcomes,
    )
}
