SELECT * FROM (${topic_page_lists}) WHERE doc IN (SELECT doc FROM report_files WHERE kind = 'overview')
