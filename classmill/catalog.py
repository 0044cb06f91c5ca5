"""Registry of all jobs, keyed by name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from classmill.plans.evaluation import image_runs, learning_curves, promotion_runs
from classmill.plans.files import large_csv
from classmill.plans.models import store
from classmill.plans.pictures import backbones, digits, flowers, frames, inventory, pets
from classmill.plans.promotion import classifiers, past_searches, stored_models
from classmill.plans.staff import exports, features, profile, rebalancing
from classmill.plans.trials import searches
from classmill.streaming import cameras, intake, promotion, trials

JOBS: dict[str, Callable[..., DataFrame]] = {
    job.__name__: job
    for job in (
        exports.employee_csv_ingest,
        exports.employee_csv_column_types,
        large_csv.csv_multiline_load,
        profile.employee_profile_report,
        profile.employee_duplicate_count,
        profile.promoted_employee_preview,
        profile.employee_value_counts,
        profile.promotion_bias_check,
        profile.employee_histograms,
        profile.employee_density_curves,
        profile.employee_box_stats,
        profile.employee_outlier_rows,
        profile.feature_correlation_matrix,
        profile.category_pair_association,
        profile.region_promotion_crosstab,
        features.employee_split,
        features.employee_split_many_classes,
        features.employee_train_sample,
        features.promotion_features_six,
        features.promotion_features_four,
        features.employee_impute_and_derive,
        features.employee_clip_and_scale,
        features.employee_target_encoding,
        features.feature_skew_check,
        features.service_box_cox,
        features.promotion_association_report,
        features.feature_selection,
        features.employee_projection_2d,
        rebalancing.employee_nearest_neighbours,
        rebalancing.employee_prototypes,
        rebalancing.embedding_nearest_neighbours_approx,
        rebalancing.promotion_oversample,
        rebalancing.promotion_edited_neighbours,
        rebalancing.promotion_oversample_and_clean,
        rebalancing.promotion_cluster_centroids,
        stored_models.promotion_predict,
        stored_models.promotion_evaluate_models,
        classifiers.promotion_network_training,
        classifiers.promotion_train_and_evaluate,
        classifiers.promotion_compare_rebalancing,
        classifiers.promotion_compare_averaging,
        classifiers.promotion_hyperband_search,
        classifiers.promotion_model_cleaned,
        classifiers.promotion_model_centroids,
        classifiers.promotion_model_weighted,
        past_searches.promotion_retrain_from_trials,
        past_searches.promotion_rescore_saved_trials,
        promotion_runs.score_decisions,
        promotion_runs.score_quantiles,
        promotion_runs.score_quantiles_approx,
        promotion_runs.score_binary_metrics,
        promotion_runs.score_metrics_by_segment,
        promotion_runs.score_batch_mean_f1,
        promotion_runs.score_threshold_sweep,
        promotion_runs.score_best_threshold,
        promotion_runs.score_pr_curve,
        promotion_runs.score_pr_area,
        promotion_runs.score_pr_area_binned,
        promotion_runs.score_losses,
        promotion_runs.promotion_run_leaderboard,
        image_runs.class_top_prediction,
        image_runs.class_confusion_matrix,
        image_runs.class_report,
        image_runs.class_cross_entropy,
        learning_curves.training_curves,
        learning_curves.training_early_stopping,
        searches.trial_store_load,
        searches.trial_metrics,
        searches.trial_best_per_search,
        searches.trial_round_promotions,
        searches.trial_lineage,
        searches.search_resume_plan,
        searches.search_folder_report,
        searches.search_sample_configurations,
        store.model_store_save_load,
        store.model_summary,
        inventory.image_dataset_info,
        flowers.flower_shard_scan,
        flowers.flower_record_parse,
        flowers.flower_decode_images,
        flowers.flower_class_weights,
        flowers.flower_augment,
        flowers.flower_embeddings,
        flowers.flower_nearest_train_pictures,
        flowers.flower_label_check,
        flowers.flower_predict_unlabelled,
        flowers.flower_evaluate_model,
        flowers.flower_head_training,
        flowers.flower_transfer_learning,
        backbones.flower_onnx_backbone_training,
        digits.digit_folder_load,
        digits.digit_epoch_batches,
        digits.digit_predict,
        digits.digit_classifier_training,
        digits.digit_fine_tune,
        pets.pet_prepare_tensors,
        pets.pet_positional_split,
        pets.pet_augment,
        pets.pet_predict,
        pets.pet_channel_order_check,
        pets.pet_classifier_training,
        frames.frame_resize_hermite,
        frames.frame_pack_tensors,
        cameras.stream_latest_frame,
        cameras.stream_frame_shedding,
        cameras.stream_pet_classify_frames,
        cameras.stream_flower_on_demand,
        cameras.stream_flower_on_demand_onnx,
        cameras.stream_pet_live_label,
        intake.stream_flower_shard_intake,
        promotion.stream_score_employee_files,
        promotion.stream_apply_saved_features,
        promotion.stream_running_metrics,
        trials.stream_trial_upsert,
    )
}
