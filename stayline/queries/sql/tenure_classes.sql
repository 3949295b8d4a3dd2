SELECT * FROM (
    VALUES ('0 to 3 Months', 1), ('3 to 6 Months', 2), ('6 to 12 Months', 3), ('12 to 36 Months', 4),
        ('More than 36 Months', 5)
) classes(classe_anciennete, class_order)
