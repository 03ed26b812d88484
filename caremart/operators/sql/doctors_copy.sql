SELECT * FROM doctors
