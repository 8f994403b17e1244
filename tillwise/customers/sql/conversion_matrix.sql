-- uses: session_conversion
SELECT country,
       max(conversion_rate) FILTER (device = 'desktop') AS desktop,
       max(conversion_rate) FILTER (device = 'mobile') AS mobile,
       max(conversion_rate) FILTER (device = 'tablet') AS tablet,
       max(conversion_rate) FILTER (device = 'tv') AS tv
FROM session_conversion
GROUP BY country
