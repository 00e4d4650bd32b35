"""Statistical models of trips and their CO2. All are fitted deterministically, without sampling."""
