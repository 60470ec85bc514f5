SELECT given_names, surnames FROM customers
