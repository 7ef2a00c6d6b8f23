-- uses: transaction_heads, exec_arguments
SELECT wallet, tx_hash, '0x' || canonical AS canonical_input, canonical <> digits AS changed
FROM transaction_heads JOIN exec_arguments ON origin = 'transactions' AND id = row_id
