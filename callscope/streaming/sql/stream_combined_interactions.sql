-- uses: calls, custom_labels
SELECT target AS address, count(*) AS amount_of_times_interacted_with, custom_label
FROM calls LEFT JOIN custom_labels ON custom_labels.address = target GROUP BY ALL
