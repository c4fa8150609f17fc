-- uses: judged_replies, recover_wind_fields, places
WITH winds AS (
    SELECT wind.*
    FROM recover_wind_fields wind JOIN judged_replies USING (response_id)
    WHERE isfinite(windspeed) AND windspeed >= 0 AND winddirection BETWEEN 0 AND 360
      AND strftime(try_strptime(members['time'], '"%Y-%m-%dT%H:%M"'), '"%Y-%m-%dT%H:%M"')
          = members['time']
    QUALIFY row_number() OVER (
        PARTITION BY wind.location_id, members['time']
        ORDER BY fetched_at DESC, windspeed DESC, winddirection DESC, gust_peak DESC NULLS LAST) = 1
), sectors AS (
    SELECT cell_lat, cell_lon,
           if(windspeed < 1, 'calm', ['N', 'NE', 'E', 'SE', 'S', 'SW', 'W', 'NW', 'N'][
               floor((winddirection + 22.5) / 45)::INT + 1]) AS sector,
           count(*) AS readings, avg(windspeed) AS mean_speed,
           max(gust_peak) FILTER (isfinite(gust_peak)) AS max_gust
    FROM winds JOIN places USING (location_id)
    GROUP BY ALL
)
SELECT *, readings / sum(readings) OVER (PARTITION BY cell_lat, cell_lon) AS share FROM sectors
