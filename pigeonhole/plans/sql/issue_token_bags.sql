WITH
{{stored_bags}}
SELECT record_id, term, occurrences, bag_length FROM bags JOIN stored USING (doc)
