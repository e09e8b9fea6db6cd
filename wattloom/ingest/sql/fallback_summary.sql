-- uses: bulk_agreement
SELECT coalesce(sum(n_fill), 0)::BIGINT AS n_rows, max(newest_fill) AS newest_hour, count(*) AS n_checked_pairs,
       count(*) FILTER (n_fill > 0) AS n_filled_pairs, count(*) FILTER (status <> 'believed') AS n_refused_pairs
FROM bulk_agreement WHERE status <> 'no_watermark'
