SELECT * FROM marts
