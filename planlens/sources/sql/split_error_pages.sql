SELECT search_id, page_no, http_status, error_kind, body FROM answers WHERE error_kind IS NOT NULL
