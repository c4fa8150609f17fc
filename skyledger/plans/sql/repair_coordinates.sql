-- uses: places
WITH typed AS (
    SELECT *, if(longitude IS NULL, string_split(latitude, '&longitude='), [latitude, longitude])
              AS parts
    FROM locations ANTI JOIN places USING (location_id)
), signed AS (
    SELECT *,
           [translate(trim(part, ' '), ',−', '.-') FOR part IN parts] AS plain,
           [regexp_replace(regexp_replace(plain[1], '^([\d.]+)° ?N$', '\1'), '^([\d.]+)° ?S$', '-\1'),
            regexp_replace(regexp_replace(plain[2], '^([\d.]+)° ?E$', '\1'), '^([\d.]+)° ?[WO]$', '-\1')
           ] AS texts,
           [try_cast(regexp_extract(text, '^([-+]?\d+(\.\d+)?([eE][-+]?\d+)?)°?$', 1) AS DOUBLE)
            FOR text IN texts] AS numbers
    FROM typed
    WHERE len(parts) = 2
)
SELECT location_id, latitude, longitude, numbers[1] AS lat, numbers[2] AS lon
FROM signed
WHERE abs(lat) <= 90 AND abs(lon) <= 180
