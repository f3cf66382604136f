SELECT record_id, CASE WHEN isfinite(COLUMNS(* EXCLUDE record_id)) THEN COLUMNS(* EXCLUDE record_id) END
FROM housing_raw
