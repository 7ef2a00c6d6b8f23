-- uses: calls
SELECT target AS address, count(*) AS amount_of_times_interacted_with FROM calls WHERE recent GROUP BY ALL
