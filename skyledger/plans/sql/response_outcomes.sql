-- uses: judged_replies
SELECT response_id, location_id, status_code, outcome FROM judged_replies
