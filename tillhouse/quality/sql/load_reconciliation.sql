SELECT make_timestamp(epoch_us(r.received_at))::DATE AS received_date, count(*) AS received_rows,
       count(*) FILTER (c.arrival_no IS NULL) AS invalid_rows,
       count(c.arrival_no) FILTER (t.arrival_no IS NULL) AS repeated_rows,
       count(t.arrival_no) FILTER (f.arrival_no IS NULL) AS unmatched_rows,
       count(f.arrival_no) AS loaded_rows,
       count(f.arrival_no) FILTER (m.customer_id IS NULL) AS unknown_customer_rows,
       coalesce(sum(f.total_sale), 0)::DECIMAL(28, 2) AS loaded_revenue
FROM transaction_feed r
LEFT JOIN complete_feed c ON c.arrival_no = r.arrival_no
LEFT JOIN first_transactions t ON t.arrival_no = r.arrival_no
LEFT JOIN facts f ON f.arrival_no = r.arrival_no
LEFT JOIN customer_master m ON m.customer_id = r.customer_id
GROUP BY 1
