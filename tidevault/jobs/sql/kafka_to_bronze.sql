SELECT m.* FROM broker_messages m JOIN topic_fields USING (topic) WHERE configured
