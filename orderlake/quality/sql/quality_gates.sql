SELECT * FROM gate_results WHERE as_of >= DATE '2026-03-30'
