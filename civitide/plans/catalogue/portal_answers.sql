SELECT * EXCLUDE (body), if(json_valid(body), body, NULL)::JSON -> '$.result' AS result
FROM portal_replies
WHERE status = 200 AND json_valid(body)
