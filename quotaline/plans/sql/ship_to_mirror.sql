-- Bill-to and ship-to columns of the conformed master.
SELECT record_source, bill_to_customer_number, ship_to_customer_number, bill_to_location_country, ship_to_location_country
FROM {q:customer_master}
