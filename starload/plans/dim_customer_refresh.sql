-- Full refresh of the customer dimension: exactly today's loadable customers.
SELECT * FROM dim_customer_load
