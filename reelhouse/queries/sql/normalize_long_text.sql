SELECT doc_id, @tidied(text) AS clean_text, clean_text IS DISTINCT FROM text AS changed
FROM documents
