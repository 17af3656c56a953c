SELECT subject, object FROM kg_statements WHERE predicate = 'P625'
