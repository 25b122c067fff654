WITH
    booking AS (
        SELECT
            promo_id, channel_id, province_id, booking_date_key // 100 AS month,
            if(status IN ('cancelled', 'no_show'), 100, 0) AS lost,
            rental_days AS days,
            if(lost = 0, subtotal - discount_amount, 0) AS net
        FROM fact_rental JOIN dim_branch ON branch_id = branch_pickup_id
    ),
    peer AS (
        SELECT channel_id, province_id, month, avg(lost) AS lost, avg(days) AS days, avg(net) AS net
        FROM booking
        WHERE promo_id IS NULL
        GROUP BY 1, 2, 3
    )
SELECT
    promo_id,
    code,
    count(booking.lost) AS bookings,
    count(peer.lost) AS compared_bookings,
    avg(booking.lost) FILTER (peer.lost IS NOT NULL) AS lost_pct,
    avg(peer.lost) AS peer_lost_pct,
    avg(booking.days) FILTER (peer.lost IS NOT NULL) AS avg_days,
    avg(peer.days) AS peer_avg_days,
    avg(booking.net) FILTER (peer.lost IS NOT NULL) AS avg_net_eur,
    avg(peer.net) AS peer_avg_net_eur
FROM dim_promo
LEFT JOIN booking USING (promo_id)
LEFT JOIN peer USING (channel_id, province_id, month)
GROUP BY 1, 2
