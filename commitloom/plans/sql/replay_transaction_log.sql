WITH RECURSIVE log AS ({{request_log}}), {{validation}}
{{closing_store}}
