WITH cube AS (@price_cube@), @opening_selection@
SELECT * FROM rows_model
