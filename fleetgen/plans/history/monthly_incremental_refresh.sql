SELECT
    period,
    plant_id,
    mwh::DOUBLE AS production_mwh,
    CASE WHEN has_only_new_rows THEN 'inserted' WHEN has_new_rows THEN 'updated' ELSE 'kept' END
        AS change_kind
FROM extended_months
