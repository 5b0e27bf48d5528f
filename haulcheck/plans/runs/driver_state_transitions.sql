-- Each change of a driver's state.
WITH p AS (SELECT DISTINCT * FROM driver_status),
w AS (
    SELECT driver_id, polled_at, driverState,
           lag(driverState) OVER (PARTITION BY driver_id ORDER BY polled_at, driverState) AS prev_state,
           lag(polled_at) OVER (PARTITION BY driver_id ORDER BY polled_at, driverState) AS prev_at
    FROM p
)
SELECT driver_id, polled_at, driverState, prev_state,
       CAST(trunc(epoch_us(polled_at - prev_at) / 1000000) AS BIGINT) AS seconds_since
FROM w WHERE prev_at IS NULL OR driverState IS DISTINCT FROM prev_state
