SELECT
    house_id,
    update_id,
    CASE
        WHEN isfinite(COLUMNS(* EXCLUDE (house_id, update_id, changed_at)))
        THEN COLUMNS(* EXCLUDE (house_id, update_id, changed_at))
    END
FROM house_updates
WHERE house_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY house_id ORDER BY changed_at DESC, update_id DESC) = 1
