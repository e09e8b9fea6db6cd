-- The requests, with whether their own response and whether any for the same window was accepted.
-- uses: response_verdicts
SELECT q.*, verdict, verdict = 'ok' AS is_accepted,
       bool_or(verdict = 'ok') OVER (PARTITION BY run_mode, route_key, respondent, window_start, window_end)
           AS is_closed
FROM api_requests q JOIN response_verdicts USING (request_id)
