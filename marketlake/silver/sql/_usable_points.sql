SELECT * FROM geolocation WHERE geolocation_lat BETWEEN -33.7 AND 5.2 AND geolocation_lng BETWEEN -73.9 AND -34.8
