SELECT
    period,
    plant_id,
    local_date AS peak_date,
    local_hour AS peak_hour,
    fleet::DOUBLE AS fleet_mwh,
    mwh::DOUBLE AS plant_mwh,
    own_peak::DOUBLE AS own_peak_mwh
FROM (
    SELECT
        *,
        sum(mwh) OVER (PARTITION BY hour_no) AS fleet,
        max(mwh) OVER (PARTITION BY period, plant_id) AS own_peak
    FROM owned_hours
)
QUALIFY rank() OVER (PARTITION BY period ORDER BY fleet DESC, hour_no) = 1
