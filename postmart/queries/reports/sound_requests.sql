-- uses: validate_report_requests
SELECT request_id, report, query_text, channel_name AS only_in, effective_limit, effective_days
FROM validate_report_requests JOIN report_requests USING (request_id)
WHERE status = 'ok'
