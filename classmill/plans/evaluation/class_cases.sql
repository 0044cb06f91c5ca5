-- The intact vectors that have an entry for their label.
SELECT * FROM $class_vectors WHERE label >= 0 AND label < len(probs)
