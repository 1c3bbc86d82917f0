-- uses: current_arrival_delay
SELECT * FROM current_arrival_delay
