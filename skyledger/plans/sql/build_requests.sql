SELECT location_id,
       'https://weather.example/v1/forecast?' || concat_ws('&',
           'latitude=' || replace(url_encode(latitude), '%20', '+'),
           'longitude=' || replace(url_encode(longitude), '%20', '+'),
           'current_weather=True',
           'timezone=America%2FArgentina%2FBuenos_Aires') AS url
FROM locations
