avg(global_active_power) AS avg_power,
max(global_active_power) AS peak_power,
sum(sub_metering_1) AS kitchen_wh,
sum(sub_metering_2) AS laundry_wh,
sum(sub_metering_3) AS water_heater_ac_wh,
count(*) AS samples
