-- Vehicle registrations in id order: plate required and not already taken by an added vehicle.
WITH v AS (SELECT *, lower(strip_accents(rtrim(license_plate))) AS k,
                  license_plate IS NULL OR length(trim(license_plate)) = 0 AS missing FROM vehicles)
SELECT vehicle_id,
       CASE WHEN missing THEN 'missing_plate'
            WHEN vehicle_id > (SELECT min(w.vehicle_id) FROM v w WHERE NOT w.missing AND w.k = v.k) THEN 'duplicate_plate'
            ELSE 'added' END AS code
FROM v
