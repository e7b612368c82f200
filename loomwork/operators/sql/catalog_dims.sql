SELECT fdm4_store, brand, category FROM ({{desired_set}}) x
