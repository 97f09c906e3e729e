-- The rows of `positions` with the national grid x and y of their lon and lat.
WITH cartesian AS (
    SELECT p, 1 - (6356752.3142e0 / 6378137) ** 2 AS e2,
           6378137 / sqrt(1 - e2 * sin(radians(lat)) ** 2) AS nu,
           nu * cos(radians(lat)) * cos(radians(lon)) AS cx,
           nu * cos(radians(lat)) * sin(radians(lon)) AS cy,
           (1 - e2) * nu * sin(radians(lat)) AS cz,
           1 + 20.4894e-6 AS s, radians(-0.1502e0 / 3600) AS rx, radians(-0.2470e0 / 3600) AS ry,
           radians(-0.8421e0 / 3600) AS rz
    FROM positions p
), shifted AS (
    SELECT p, -446.448e0 + s * cx - rz * cy + ry * cz AS u, 125.157e0 + rz * cx + s * cy - rx * cz AS v,
           -542.060e0 - ry * cx + rx * cy + s * cz AS w,
           6377563.396e0 AS a, 6356256.909e0 AS b, 0.9996012717e0 AS f, 1 - (b / a) ** 2 AS ee
    FROM cartesian
), geodetic AS (
    SELECT *, sqrt(u * u + v * v) AS r, atan2(w * a, r * b) AS beta,
           atan2(w + ee / (1 - ee) * b * sin(beta) ** 3, r - ee * a * cos(beta) ** 3) AS phi,
           atan2(v, u) + radians(2) AS l, (a - b) / (a + b) AS n
    FROM shifted
), radii AS (
    SELECT *, a * f / sqrt(1 - ee * sin(phi) ** 2) AS nu,
           a * f * (1 - ee) / (1 - ee * sin(phi) ** 2) ** 1.5 AS rho, nu / rho - 1 AS eta,
           cos(phi) AS c, tan(phi) AS t, phi - radians(49) AS less, phi + radians(49) AS more
    FROM geodetic
)
SELECT unnest(p),
       400000 + nu * c * l + nu / 6 * c ** 3 * (nu / rho - t ** 2) * l ** 3
           + nu / 120 * c ** 5 * (5 - 18 * t ** 2 + t ** 4 + 14 * eta - 58 * t ** 2 * eta) * l ** 5 AS x,
       -100000 + b * f * ((1 + n + 1.25 * n ** 2 + 1.25 * n ** 3) * less
                          - (3 * n + 3 * n ** 2 + 21 / 8 * n ** 3) * sin(less) * cos(more)
                          + 15 / 8 * (n ** 2 + n ** 3) * sin(2 * less) * cos(2 * more)
                          - 35 / 24 * n ** 3 * sin(3 * less) * cos(3 * more))
           + nu / 2 * sin(phi) * c * l ** 2
           + nu / 24 * sin(phi) * c ** 3 * (5 - t ** 2 + 9 * eta) * l ** 4
           + nu / 720 * sin(phi) * c ** 5 * (61 - 58 * t ** 2 + t ** 4) * l ** 6 AS y
FROM radii
