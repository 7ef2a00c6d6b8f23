-- uses: outside_stats
SELECT * FROM outside_stats
