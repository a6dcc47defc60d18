SELECT *, (join_date < offer_date) IS TRUE AS date_inversion_flag FROM offers
