SELECT * FROM {{requests_of_all_topics}} WHERE lower(topic) = 'rawlogs'
