SELECT ticker, date, close, round(close::VARCHAR::DECIMAL(38, 20), 4)::DOUBLE AS close_price
FROM winners
