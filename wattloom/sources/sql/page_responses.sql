-- Each page that has a request, once, with its response object if it is readable.
SELECT page_id, request_id, route_key,
       CASE WHEN json_type(document, '$.response') = 'OBJECT' THEN json_extract(document, '$.response') END AS response
FROM (
    SELECT page_id, request_id, CASE WHEN json_valid(body) THEN body END AS document
    FROM (SELECT DISTINCT page_id, request_id, body FROM api_pages)
)
JOIN api_requests USING (request_id)
