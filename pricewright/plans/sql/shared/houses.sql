SELECT house_id, CASE WHEN isfinite(COLUMNS(* EXCLUDE house_id)) THEN COLUMNS(* EXCLUDE house_id) END
FROM house_data
