SELECT run_id, example_id, predicted, class_name, list_max(probs)::DOUBLE AS confidence
FROM $class_vectors AS vectors LEFT JOIN class_names ON class_names.task = vectors.task AND class_index = predicted
